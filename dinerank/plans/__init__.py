"""Multi-step plans: the versioned store and the weekly refresh built on it."""
