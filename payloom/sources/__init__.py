"""Read the Bronze, landing and lookup tables and validate them against their declared schemas."""
