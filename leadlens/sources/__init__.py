"""Reading the tables, typing the text delivery, and writing results."""
