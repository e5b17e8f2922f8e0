"""Generic DataFrame operators shared by the jobs."""
