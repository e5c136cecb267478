"""General-purpose distributed operators that keep the amount of data per task bounded."""
