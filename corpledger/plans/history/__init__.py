"""Company profile history."""
