"""DataFrame -> DataFrame building blocks of the attendance jobs."""
