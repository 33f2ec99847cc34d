-- The rows above each book's footer.
SELECT * EXCLUDE (from_end) FROM distinct_rows WHERE from_end > 4
