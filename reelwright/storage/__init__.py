"""Storage layer: scratch tables, published tables, the landing zone and the warehouse."""
