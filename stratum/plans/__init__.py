"""Layer jobs, the daily load, gold jobs and the named reports."""
