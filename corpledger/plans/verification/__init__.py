"""Identity verification and the compliance warehouse."""
