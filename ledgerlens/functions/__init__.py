"""Column names, schemas and scalar expressions shared by every operator."""
