"""Business reports built on a persisted star schema."""
