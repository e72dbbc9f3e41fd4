"""Column expressions shared by the jobs: hire-time parsing, name normal
forms and CSV record splitting."""
