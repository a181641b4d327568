"""Source readers that convert inputs to typed bronze rows and report unreadable data."""
