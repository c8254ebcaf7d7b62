"""Analytics for products, order value, conversion, abandonment, sessions, attribution and market baskets."""
