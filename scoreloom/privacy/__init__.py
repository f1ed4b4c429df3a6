"""Privacy-preserving extracts and reports for sharing outside the team."""
