"""DataFrame transformations that turn raw registry rows into report records."""
