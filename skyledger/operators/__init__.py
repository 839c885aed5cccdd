"""Reusable DataFrame -> DataFrame operators. Generic operators take column
names; only the plans know the star schema."""
