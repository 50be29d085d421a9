"""Inputs and outputs: table scans, index lists, provider payloads and the layered store."""
