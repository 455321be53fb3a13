"""Historical analysis and change detection based on monthly status snapshots."""
