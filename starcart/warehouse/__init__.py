"""The star schema: staging, six dimension tables, two fact tables and their load steps."""
