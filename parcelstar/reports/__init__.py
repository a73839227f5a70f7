"""Reports on deliveries, sellers, buyers and products. Each takes a ``plans.mart.Mart``."""
