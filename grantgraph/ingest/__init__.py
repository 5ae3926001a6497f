"""Load exports and API responses into tables and keep those tables up to date."""
