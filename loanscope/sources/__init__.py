"""Reading the portfolio tables and writing results."""
