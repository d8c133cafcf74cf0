"""Visitor behaviour: sessions, journeys and audiences."""
