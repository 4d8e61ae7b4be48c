"""Lazy DataFrame plans for the three pipelines: agency codes, attribution and the policy report."""
