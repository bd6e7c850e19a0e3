"""Lazy DataFrame operators of the incident chain."""
