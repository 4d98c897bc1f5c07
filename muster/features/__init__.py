"""Feature engineering: transform raw passenger records into model inputs."""
