"""Streaming jobs that turn raw topics into dimensions, facts and windowed dashboard metrics."""
