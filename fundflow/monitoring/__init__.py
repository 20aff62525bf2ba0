"""Monitoring of the publisher's file listings and reports across successive captures."""
