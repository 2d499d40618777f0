"""Business reports on stock, sales and accounts."""
