"""Detection of rows that violate the data model's constraints."""
