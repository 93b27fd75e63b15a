"""Query plans: the sales extract and everything built on it."""
