"""Entity resolution jobs for students and schools."""
