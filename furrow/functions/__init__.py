"""Column-expression helpers: parsing, hashing and small array algebra."""
