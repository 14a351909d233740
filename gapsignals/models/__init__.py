"""Statistical models of gap behaviour, trained and scored on Spark."""
