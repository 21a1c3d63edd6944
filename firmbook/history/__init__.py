"""Change tracking across monthly data drops."""
