"""Table-level jobs: the fact, the reports, the warehouse and its refreshes."""
