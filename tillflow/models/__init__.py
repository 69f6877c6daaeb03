"""Models trained on stored orders."""
