"""Data preparation, fitting, tuning and scoring for the goal models."""
