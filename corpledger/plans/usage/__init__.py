"""Request quota usage analysis and fetch prioritisation."""
