"""Tables and the multi-table jobs: load, back up, restore, build reports."""
