"""Plans: the SQL form of the reports and the end-to-end runs."""
