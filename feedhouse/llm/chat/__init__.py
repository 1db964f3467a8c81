"""Convert reply trees and turn tables to formatted conversations using only built-in Spark functions."""
