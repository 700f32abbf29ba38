"""Column-level cleansing and conforming rules, built from Spark functions."""

from brickyard.functions.rules import *
