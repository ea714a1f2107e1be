"""DataFrame -> DataFrame building blocks of the moderation and harvest jobs."""
