"""Writers for the stored table and its exports."""
