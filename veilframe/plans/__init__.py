"""Masking policies, their configuration files and the maps they require."""
