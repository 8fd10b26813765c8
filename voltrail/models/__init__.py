"""Wear, normal behaviour and risk models. Only small parameter sets are collected to the driver."""
