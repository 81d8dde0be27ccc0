"""DataFrame -> DataFrame building blocks of the planning jobs."""
