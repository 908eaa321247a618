"""Company searches."""
