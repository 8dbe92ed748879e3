"""The warehouse's 14 table definitions, their loads, and the build that orchestrates them."""
