"""Reading the star, parsing raw exports and managing the warehouse catalog."""
