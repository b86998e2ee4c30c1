"""DataFrame transformations designed to scale to large and skewed inputs."""
