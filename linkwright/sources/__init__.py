"""Readers for the CRM and for the formats in which its changes are landed."""
