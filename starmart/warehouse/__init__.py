"""Create, load, audit, merge into and publish the persisted star schema."""
