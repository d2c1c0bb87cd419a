"""Table transforms, layer loads, quality checks and analytics, as DataFrame plans."""
