"""Pattern mining, estimation and prediction models for conversation data."""
