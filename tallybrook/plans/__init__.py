"""Business logic as DataFrame transformations, shared by jobs, reports and streams."""
