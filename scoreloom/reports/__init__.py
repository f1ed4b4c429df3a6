"""Reports on the stored model: performance, equity gaps, distributions and retakes."""
