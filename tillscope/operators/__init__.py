"""DataFrame-to-DataFrame operators: health, promotions, pricing, insights and profile."""
