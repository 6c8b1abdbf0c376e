"""Continuous versions of the email preparation and of identity resolution."""
