"""actibin"""
