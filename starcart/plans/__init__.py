"""Multi-step jobs. Each can be safely interrupted at any point and restarted."""
