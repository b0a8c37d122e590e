"""The rating experiment: a repeated-measures design with four alcohol levels and two lighting conditions."""
