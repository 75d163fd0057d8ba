"""Relational and window operators over keyed hourly series."""
