"""Data sources: feed definitions, CSV formats and the stages that hold incoming files."""
