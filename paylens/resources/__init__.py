"""Packaged configuration: the transaction schema document and the shipped rule file."""
