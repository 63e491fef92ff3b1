"""Models (bronze, silver, gold) and the reports built on them, as pure DataFrame functions."""
