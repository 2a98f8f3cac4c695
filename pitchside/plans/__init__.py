"""Jobs: whole query plans composed from operators, and their (spark, folder) runners."""
